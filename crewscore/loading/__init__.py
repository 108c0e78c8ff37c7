"""Loading landed CSV drops into the stored tables with validation and quarantine."""
