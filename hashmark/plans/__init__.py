"""DataFrame plans for the football data model: silver specifications, the star schema and its aggregates."""
