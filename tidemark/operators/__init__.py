"""DataFrame operators. Series operators take ``keys`` so the same code serves
one series per ticker or one per ticker and cross-validation fold."""
