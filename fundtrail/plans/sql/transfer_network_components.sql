-- uses: transfer_links
WITH RECURSIVE both_ways AS (
    SELECT cycle_year, src, dst FROM transfer_links UNION SELECT cycle_year, dst, src FROM transfer_links
), labels(cycle_year, entity_id, component_id) USING KEY (cycle_year, entity_id) AS (
    SELECT DISTINCT cycle_year, src, src FROM both_ways
    UNION ALL
    SELECT link.cycle_year, link.dst, min(changed.component_id)
    FROM labels changed
    JOIN both_ways link ON link.cycle_year = changed.cycle_year AND link.src = changed.entity_id
    JOIN recurring.labels known ON known.cycle_year = link.cycle_year AND known.entity_id = link.dst
    WHERE changed.component_id < known.component_id
    GROUP BY link.cycle_year, link.dst
)
SELECT *, count(*) OVER (PARTITION BY cycle_year, component_id) AS members FROM labels
