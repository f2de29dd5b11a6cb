"""Models trained on the event table. Predictive models train only on events before a cutoff."""
