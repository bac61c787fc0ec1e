"""Statistical models of pitches and players. Each is fitted on the cluster using its full dataset."""
