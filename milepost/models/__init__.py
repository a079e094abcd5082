"""Statistical models of the fleet, fitted and applied on the cluster."""
