"""The staging, intermediate and analytics models that make up the star schema."""
