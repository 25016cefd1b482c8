"""Jobs: staging, loads, reports and checks, each a Spark plan over the tables."""
