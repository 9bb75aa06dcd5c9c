"""Complete jobs.  Each public job is a function ``(spark, base_dir)`` that
reads the stored tables under ``base_dir`` and returns its result DataFrame;
the building blocks it composes are importable on their own."""
