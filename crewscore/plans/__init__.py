"""The service's reports and checks, each a DataFrame -> DataFrame function."""
