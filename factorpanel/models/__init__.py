"""Models fitted to the panel: winner prediction, peer groups, imputation and title matching."""
