"""Update tables incrementally with Structured Streaming as files arrive in a directory.

Arbitrarily late data must still be processed, so no watermarks are used. Row-level state is kept in
warehouse tables rather than the state store, where it would grow without bound and all duplicates
of a hot key would go through a single task. Every micro-batch is idempotent.
"""
