"""Graph operators: reads, writes, search, audit, replay and analytics."""
