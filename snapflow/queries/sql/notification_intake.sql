SELECT * FROM intake_outcomes
