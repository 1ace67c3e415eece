-- uses: score_requests
SELECT sent_day, coalesce(risk_status, 'unanswered') AS outcome, count(*) AS n_requests,
       sum(casos_sem4)::BIGINT AS total_casos, max(casos_sem4) AS max_casos
FROM score_requests
JOIN (SELECT DISTINCT request_id, make_timestamp(epoch_us(sent_at))::DATE AS sent_day
      FROM forecast_requests) USING (request_id)
GROUP BY ALL
