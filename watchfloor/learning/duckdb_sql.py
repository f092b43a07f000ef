"""Reference implementation of the association rules in DuckDB SQL. Trained models are tested on accuracy instead."""

from watchfloor.runbook.duckdb_sql import INVESTIGATION_FEATURES

SYMPTOM_PLAY_ASSOCIATIONS = f"""
WITH RECURSIVE features AS MATERIALIZED ({INVESTIGATION_FEATURES}),
shown AS (SELECT investigation_id, unnest(symptoms) AS symptom FROM features),
taken AS (SELECT investigation_id, unnest(containment_actions) AS play FROM features),
subsets(investigation_id, symptom_signature, last_symptom) AS (
    SELECT investigation_id, symptom, symptom FROM shown
    UNION ALL
    SELECT investigation_id, symptom_signature || ',' || symptom, symptom
    FROM subsets JOIN shown USING (investigation_id) WHERE symptom > last_symptom),
covered AS (SELECT symptom_signature, count(*) AS cases FROM subsets GROUP BY ALL),
shares AS (SELECT play, count(*) / (SELECT count(*) FROM investigations) AS share FROM taken GROUP BY play)
SELECT symptom_signature, play, count(*) AS support, count(*) / cases AS confidence, count(*) / cases / share AS lift
FROM subsets JOIN taken USING (investigation_id) JOIN covered USING (symptom_signature) JOIN shares USING (play)
GROUP BY symptom_signature, play, cases, share
HAVING 200 * count(*) >= (SELECT count(*) FROM investigations) AND 2 * count(*) >= cases"""
