"""The reports: compositions of operators, each with a runner over a folder of tables."""
