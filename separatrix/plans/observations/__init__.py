"""Jobs on two-feature observations, grouped by scenario or cohort."""
