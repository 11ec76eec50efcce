"""Statistical models of how sales depend on the weather, fitted across the cluster."""
