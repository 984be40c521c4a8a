-- uses: clean_accounts
SELECT * EXCLUDE (account_name, seats, is_trial, raw_churn_flag) FROM clean_accounts
