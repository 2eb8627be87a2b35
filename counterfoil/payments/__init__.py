"""Jobs for accounts payable and supplier payments."""
