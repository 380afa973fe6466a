-- uses: yearly_risk_ranking
SELECT *, lag(risk_rank) OVER (PARTITION BY region ORDER BY year) - risk_rank AS rank_change
FROM yearly_risk_ranking
