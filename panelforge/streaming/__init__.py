"""Incremental maintenance of the stored tables: merging late salary lines,
refreshing affected seasons, and Structured Streaming loaders that keep the
batting table, award history and panel current as source files land."""
