"""DataFrame operators: row transforms, parsing, rolling and final
aggregates, ranking, repartitioning and user-function hooks."""
