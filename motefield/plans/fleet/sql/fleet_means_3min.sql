WITH $fleet_points, counted AS (FROM points)
$period_means
