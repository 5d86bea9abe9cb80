SELECT * FROM session_sources
