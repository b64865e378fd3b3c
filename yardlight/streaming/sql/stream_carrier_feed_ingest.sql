-- The raw table once all files have arrived.
-- uses: new_loads
FROM new_loads
