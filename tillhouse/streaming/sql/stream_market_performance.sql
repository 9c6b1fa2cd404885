SELECT * FROM {{refresh_market_performance}}
