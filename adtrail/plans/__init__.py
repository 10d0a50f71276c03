"""Jobs of (session, tables folder) that compose operators into results."""
