"""DataFrame operators: records (map, filter, unnest, aggregate), positional
alignment (zip, select) and log-line parsing."""
