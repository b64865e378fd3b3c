-- Every table with all tables built from it, breadth first.
WITH RECURSIVE reached(changed_table, affected_table, hops) USING KEY (changed_table, affected_table) AS (
    SELECT DISTINCT upstream_table, downstream_table, 1 FROM lineage_edges WHERE upstream_table <> downstream_table
    UNION ALL
    SELECT DISTINCT r.changed_table, e.downstream_table, r.hops + 1
    FROM reached r JOIN lineage_edges e ON e.upstream_table = r.affected_table
    WHERE e.downstream_table <> r.changed_table AND NOT EXISTS (
        FROM recurring.reached known
        WHERE known.changed_table = r.changed_table AND known.affected_table = e.downstream_table
    )
)
FROM reached
