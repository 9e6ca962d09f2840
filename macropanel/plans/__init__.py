"""Query plans over the survey, series, bond and output-gap inputs."""
