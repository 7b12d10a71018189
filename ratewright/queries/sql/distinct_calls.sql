SELECT DISTINCT * EXCLUDE (body) FROM fx_responses
