WITH $fleet_samples, $fleet_points, $logged_samples
SELECT * FROM logged
