"""Update stored tables incrementally from new deliveries, without a full refresh."""
