"""factweave: knowledge-graph jobs on Spark."""
