SELECT item, price, price - price * 0.2 AS discounted FROM item_prices
