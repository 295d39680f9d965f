"""DataFrame -> DataFrame operators of the trending jobs."""
