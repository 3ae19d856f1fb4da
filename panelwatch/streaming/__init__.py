"""Tables kept current from data that arrives day by day."""
