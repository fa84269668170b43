"""Sources and sinks: store exports, saved graphs, JSON Lines and JDBC."""
