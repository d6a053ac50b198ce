-- uses: opportunity_ranking
SELECT * EXCLUDE (data_vintage_flag, top_down_reliability)
FROM opportunity_ranking WHERE top_down_reliability = 'moderate' ORDER BY opportunity_rank LIMIT 5
