"""Models trained on the data feeds. Each reduces its feed to weighted aggregates before training."""
