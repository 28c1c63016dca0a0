"""Small statistical models on the retail tables. Each is fitted and applied by Spark jobs."""
