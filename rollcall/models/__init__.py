"""Jobs that train models on the stored users and the topic."""
