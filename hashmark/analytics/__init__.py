"""Analytics built on the star schema and the participation, tracking and charting feeds."""
