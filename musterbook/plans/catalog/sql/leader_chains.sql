WITH RECURSIVE reached(leader_id, reached_id, hops) USING KEY (leader_id, reached_id) AS (
    SELECT datasheet_id, attached_datasheet_id, 1 FROM load_leader_links
    UNION ALL
    SELECT DISTINCT r.leader_id, l.attached_datasheet_id, r.hops + 1
    FROM reached r
    JOIN load_leader_links l ON l.datasheet_id = r.reached_id
    ANTI JOIN recurring.reached k ON k.leader_id = r.leader_id AND k.reached_id = l.attached_datasheet_id
)
SELECT * FROM reached
