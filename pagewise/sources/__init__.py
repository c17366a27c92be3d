"""Sources: the ``paged_rest`` Spark data source and readers for captured traffic."""
