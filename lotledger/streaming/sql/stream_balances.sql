SELECT * FROM {{plans/posted_balances}}
