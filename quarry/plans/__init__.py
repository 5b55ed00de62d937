"""Query plans: loaders and queries over transit and paper tables."""
