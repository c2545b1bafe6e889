SELECT material_id, received, consumed, stock, last_movement_date FROM materials
