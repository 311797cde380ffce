"""DataFrame -> DataFrame operators over responses, listings and histories."""
