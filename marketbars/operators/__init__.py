"""DataFrame -> DataFrame operators over bar and indicator tables."""
