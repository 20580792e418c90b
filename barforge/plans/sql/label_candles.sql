-- Stored candles with the display name and icon of exactly the same symbol.
SELECT c.*, a.name, a.icon_url
FROM candles_1m c LEFT JOIN assets a ON a.symbol = c.symbol
