"""DataFrame -> DataFrame operators of the release-impact analysis."""
