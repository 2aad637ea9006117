"""Chart datasets: nine predefined reports, ad-hoc SQL queries and ad-hoc scatter plots."""
