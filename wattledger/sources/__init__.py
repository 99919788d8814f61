"""Data sources and sinks: tables, the warehouse, landing directories and transports."""
