SELECT DISTINCT catcode FROM industry_codes WHERE starts_with(catcode, 'Z5')
