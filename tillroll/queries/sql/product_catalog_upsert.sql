-- uses: updated_products
SELECT u.*, CASE WHEN p.product_id IS NULL THEN 'inserted'
                 WHEN row(u.product_name, u.category, u.price)
                      IS DISTINCT FROM row(p.product_name, p.category, p.price) THEN 'updated'
                 ELSE 'unchanged' END AS action
FROM updated_products u LEFT JOIN product_details p ON p.product_id = u.product_id
