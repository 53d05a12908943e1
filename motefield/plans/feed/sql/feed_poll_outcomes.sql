WITH $good_polls, $poll_outcomes
SELECT * FROM poll_outcomes
