"""Analysis of the dashboard's server fleet: instance states, utilisation, logs and autoscaling policy."""
