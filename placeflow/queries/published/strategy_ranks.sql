SELECT restaurant_id,
    rank() OVER (ORDER BY rec_quality DESC) AS quality_rank,
    rank() OVER (ORDER BY rec_balanced DESC) AS balanced_rank,
    rank() OVER (ORDER BY rec_convenience DESC) AS convenience_rank,
    greatest(quality_rank, balanced_rank, convenience_rank) - least(quality_rank, balanced_rank, convenience_rank)
        AS rank_spread
FROM app_places
WHERE rec_quality IS NOT NULL AND rec_balanced IS NOT NULL AND rec_convenience IS NOT NULL
