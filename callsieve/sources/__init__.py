"""Data sources and sinks: input tables, stored outputs and databases."""
