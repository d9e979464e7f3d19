SELECT concept, value, count(*) AS tokens_estimate, (sum(count(*)) OVER ())::BIGINT AS total_tokens
FROM $tokens
GROUP BY concept, value
QUALIFY tokens_estimate * 1000 >= total_tokens
