SELECT order_line_id, sent.channel AS raw_channel, sent.currency AS raw_currency, channel, currency
FROM typed_sales
