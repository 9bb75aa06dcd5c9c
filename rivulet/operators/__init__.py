"""DataFrame operators; each takes and returns DataFrames, batch or streaming
where the semantics allow."""
