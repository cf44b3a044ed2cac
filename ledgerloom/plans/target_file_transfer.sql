SELECT * FROM merchant_target
