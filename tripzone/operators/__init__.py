"""DataFrame -> DataFrame building blocks of the trip, venue and zone jobs."""
