"""Loading the stored tables, parsing landed responses, and the stores."""
