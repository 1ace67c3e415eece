-- uses: model_states, model_readiness
-- Single models that load, and the per-horizon models of sets that are ready.
SELECT model_id, model_set, horizon
FROM model_states LEFT JOIN model_readiness USING (model_set, horizon)
WHERE set_ready OR (horizon = 0 AND loads)
