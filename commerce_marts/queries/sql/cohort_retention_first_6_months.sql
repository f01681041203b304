SELECT * FROM {{v_cohort_retention}} WHERE months_since_cohort <= 6
